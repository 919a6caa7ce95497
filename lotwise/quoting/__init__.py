"""Quote generation for tables of price requests, using the serving table or a model."""
