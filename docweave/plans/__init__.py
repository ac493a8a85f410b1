"""Named jobs over a catalogue folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

The functions here wire sources to operators; the operators hold the logic. Jobs
with side effects are named ``run_*``: the sync jobs (writing a target, committing
offsets) in :mod:`docweave.plans.sync`, the jobs that write tables or text files in
:mod:`docweave.plans.exports`, and landing in :mod:`docweave.plans.landing`.
"""
