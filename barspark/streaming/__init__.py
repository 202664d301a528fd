"""Structured Streaming versions of the jobs.

Each job returns a ``DataStreamWriter`` with its checkpoint location set; the caller sets the trigger and
starts the query. Jobs that consume the feed use no watermark, since late-arriving rows must never be
dropped. The data needed to process late rows is kept in the output tables instead of the state store,
so streaming state does not grow with history.
"""
