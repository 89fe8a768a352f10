"""signalframe: windowed time-series features and training sequences on Spark.

The package cuts keyed, ordered tables into sliding windows and computes, for
every window in parallel, autocorrelation, Fourier and short-time spectra,
wavelet band statistics, empirical modes and recurrence measures. It also
cleans the market tables those windows come from, stores feature tables by
split and serves labelled training sequences.

Sub-packages:

- ``functions``: Column expressions over ``array<double>`` signals.
- ``operators``: DataFrame-to-DataFrame operators (windows, features,
  recurrence, modes, sequences).
- ``sources``: declared-schema readers, cleaning and storage of tables.
- ``plans``: named jobs that read the tables of a folder and return a result.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
