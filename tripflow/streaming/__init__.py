"""Structured Streaming jobs that process files as they arrive in a folder.

``start_<job>(stream, output_dir, every)`` starts a query, or resumes the one that wrote ``output_dir``.
With a trigger interval in ``every`` it keeps running; otherwise it stops after processing all available data.
``run_stream_<job>`` does the same from paths and awaits termination; ``stream_<job>`` does so from a data folder.

Trips arrive up to weeks late and some timestamps are off by years, so a single outlier would advance a
watermark past all valid rows. The jobs therefore use no watermarks and never drop late data. Instead,
the state store holds only state that scales with zones and calendar periods; anything that scales
with trip volume is looked up in the output table.
"""
