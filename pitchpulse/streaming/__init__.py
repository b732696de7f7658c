"""Structured Streaming jobs that keep the attention tables current as data arrives.

Sources are streams of tweet snapshots, links and labels in arrival order
(any streaming source with the relation's schema: files landing in a folder,
a message bus, ...). Each job checkpoints its progress below the cluster's
checkpoint folder, so a restart resumes without losing or double-counting rows.
"""
