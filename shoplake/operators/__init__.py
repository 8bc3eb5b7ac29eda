"""DataFrame -> DataFrame transforms: layers, analyses, ranks, joins, reports."""
