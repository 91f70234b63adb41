"""DataFrame operators for explaining and auditing classifiers."""
