"""Ready-made batch jobs: each reads the stored tables from a folder and
returns the result DataFrame of one analysis, without collecting it."""
