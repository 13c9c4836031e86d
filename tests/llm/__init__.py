"""Tests for the text operators. All texts, chats and pages defined here are synthetic."""
