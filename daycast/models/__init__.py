"""Fitted models: the subscriber classifier, its tuning and explanation, and the sales forecasters."""
