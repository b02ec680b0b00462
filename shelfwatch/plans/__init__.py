"""Batch jobs, one package per domain.

Each package contains modules of DataFrame transformations, a ``queries`` module that runs them on a data
directory, and reference queries in ``sql/`` that the tests compare each job's output against.
"""
