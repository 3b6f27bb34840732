-- include: table_sizes
