"""DataFrame -> DataFrame operators; each works on batch input, and the
row-local ones (extraction, pairs) also on streaming input."""
