"""Structured Streaming jobs that incrementally process holds, loans and titles.

Each job is a class whose ``start`` takes the input tables, one or two of which are streams, and
whose ``result`` reads the output written so far. The ``stream_*`` functions replay a stored table
through such a job.

Spark does not split skewed joins in stateful streaming plans, and it keeps all state for a key in
one task. Jobs therefore use stateful operators only on evenly distributed keys, such as items.
Where a bestseller or an institution may be a hot key, they use ``foreachBatch`` instead: each
micro-batch reads only the stored rows it needs and writes only new or changed rows.
"""
