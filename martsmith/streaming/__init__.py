"""Streaming jobs that process feed files as they arrive.

Each job processes the files that arrived since its checkpoint and then returns its stored table.
Rerun it with the same ``output_dir`` to resume; an interruption never loses or duplicates data.
No job uses a watermark, because late rows must not be dropped.
"""
