"""Statistical and ML models. All data scans run in Spark; only model-sized results are collected to the driver."""
