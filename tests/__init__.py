"""Tests for shelfcast."""
