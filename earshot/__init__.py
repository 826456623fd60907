"""earshot: acoustic monitoring on Spark.

From a catalog of field recordings and human labels, earshot assembles training
sets, cuts clips, computes mel spectrograms, trains and evaluates a sound
classifier with MLlib, and scores every fixed-length window of a project's
recordings into a table of time-stamped detections.  Every step is a DataFrame
operator; the signal maths runs inside Arrow-batched Python tasks that Spark
partitions and schedules.
"""

from earshot.session import configure, get_session, workspace

__all__ = ["configure", "get_session", "workspace"]
