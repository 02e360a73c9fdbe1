"""Train, validate and tune binary classifiers with MLlib. Every model adds the probability of default as ``score``."""
