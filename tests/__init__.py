"""Tests for the tickmood library."""
