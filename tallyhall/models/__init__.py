"""Train, evaluate, save and apply missed-payment classifiers."""
