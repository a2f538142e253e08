"""The domain logic, one package per subject.

In each package `jobs.py` holds the entry points, which take a session and a folder of tables. The
other modules turn DataFrames into DataFrames, and the `.sql` files state the same results in
plain SQL for cross-checking. A job that writes puts its outputs in `output_dir`, by default a new
folder in the session's shared folder.
"""
