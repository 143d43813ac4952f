"""Test suite for playcut."""
