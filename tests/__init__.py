"""Tests of the vigil library."""
