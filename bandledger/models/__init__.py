"""ML models. Training and scoring both run on Spark; only coefficients are collected."""
