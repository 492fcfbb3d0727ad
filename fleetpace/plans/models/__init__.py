"""Predictive models, trained on data before the run date and evaluated on the remainder."""
