"""Jobs that incrementally update tables as orders and refunds arrive.

Rows can arrive weeks late and must not be dropped, so a watermark could never evict state. These
jobs therefore keep their state in tables rather than in the state store. Each run has two steps:

1. A streaming query filters and enriches new rows, and appends them exactly once to a
   journal (`tillbook.streaming.journal`).
2. The new journal rows are merged into the target table, rewriting only the affected weeks.

A run ends once all available data is processed. Schedule the next run or start it immediately.
"""
