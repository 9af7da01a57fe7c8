"""Tests for the twinsift library."""
