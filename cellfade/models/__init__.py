"""Fitted models of loss rates, fade and usage."""
