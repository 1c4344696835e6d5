"""DataFrame-to-DataFrame operators.  Each takes and returns DataFrames (or,
for model fits, fitted MLlib models) and composes with ``DataFrame.transform``.

* ``projection``  -- select by name or position, drop by name.
* ``filtering``   -- settled classes, wrong or right predictions.
* ``joins``       -- label join, release dates, size-checked broadcast.
* ``versions``    -- current version, version history, disposition changes, settle lag.
* ``cleaning``    -- constant columns, fill, radius bounds, the cleaning pipeline.
* ``profiling``   -- shape, value counts, distinct profiles, duplicates, per-release reports.
* ``quarantine``  -- row validation with reasons.
* ``text``        -- tokenising, word counts, top words, approximate heavy hitters.
* ``features``    -- feature choice, vector packing, label index, keyed split.
* ``modeling``    -- L1 logistic fits, tuning, path, smallest all-zero penalty, scoring.
* ``prefix_sums`` -- running totals within groups of any size.
* ``metrics``     -- confusion cells, rates, errors, exact and binned ROC area, calibration.
"""
