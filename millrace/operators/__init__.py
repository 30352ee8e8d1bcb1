"""DataFrame-to-DataFrame operators: record decoders, running aggregates, time windows,
joins and custom keyed state. They run unchanged on streams and tables."""
