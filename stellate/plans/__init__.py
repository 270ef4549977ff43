"""The wholesaler's star model, its loads and the reports built on the operators."""
