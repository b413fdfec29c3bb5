"""Accounting rules implemented as DataFrame transformations.

Each subpackage covers one area. Its ``reports`` module runs the rules on a directory of tables, and
its ``.sql`` files are independent reference implementations that the tests compare against.
"""
