"""rehablens: exploration and model preparation of rehabilitation treatment records on Spark."""
