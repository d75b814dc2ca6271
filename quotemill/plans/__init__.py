"""Batch jobs that turn landed input into warehouse tables, caches, reports and exports."""
