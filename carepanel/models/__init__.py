"""Model fitting, prediction and evaluation. Rows stay on the executors; only fixed-size summaries are collected."""

PREDICTION = "predicted_rate"
