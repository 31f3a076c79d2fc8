"""End-to-end jobs: training sets, models, scoring, evaluation and backtests."""
