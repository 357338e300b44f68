"""Reusable DataFrame operators: integrity rules, components, numbering, ordered replay."""
