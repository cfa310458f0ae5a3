"""Reusable DataFrame operators: refs, commit graphs, trees and versioned tables."""
