"""Tests for the forecourt library."""
