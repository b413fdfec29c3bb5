"""Structured Streaming jobs that incrementally maintain tables from accounting data.

Late accounting rows must never be dropped, so no stream uses a watermark. As a result, the final
tables do not depend on arrival order, batch size or restarts. Master data and plans are snapshotted
at job startup; changes to them reach an output row only when that row is next updated.
"""
