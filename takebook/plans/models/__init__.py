"""Predictive models based on features available before a task runs."""
