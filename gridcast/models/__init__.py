"""Training, persistence, backtesting and explainability for qualifying rank models."""
