"""Descriptive analyses of loss rates, capacity and vehicle usage."""
