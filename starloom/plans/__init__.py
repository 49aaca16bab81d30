"""The two stars and their analytic questions, composed from the operators."""
