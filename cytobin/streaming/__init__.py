"""Structured Streaming jobs that update results incrementally while a sequencing run is still producing data.

Most take a `Study` in which one table is a stream (see `cytobin.sources.study.stream_table`); `site_files`
watches a folder of raw files. None sets a watermark: calls and files may arrive days late and must not be dropped.
"""
