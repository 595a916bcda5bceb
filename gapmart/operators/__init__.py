"""Generic, domain-agnostic DataFrame operators."""
