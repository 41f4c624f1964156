"""Prefilter texts that cannot match a join so that they are not shuffled."""

from rollbook.operators.sieve import sieve

__all__ = ["sieve"]
