"""Models trained on the shop's historical data, each with a holdout evaluation."""
