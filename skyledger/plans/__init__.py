"""Batch jobs, organized into one package per area.

The modules in each package operate on DataFrames or a ``Store``. The ``queries`` module runs them on a
dataset folder (see ``sources.dataset``), and each ``.sql`` file expresses one result in plain SQL.
"""
