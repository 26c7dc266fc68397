"""Generic DataFrame operators with no broadband-specific logic.

Each operator returns exact results and keeps task sizes bounded, even under heavy key skew.
"""
