"""DataFrame-to-DataFrame transformations: staging, per-employee metrics,
marts, quality checks, workforce profiling, turnover modelling and model
evaluation. None of them performs I/O; only model fits trigger Spark jobs."""
