"""shiftbook: volunteer-engagement analytics on Spark.

Turns a campaign's shift sign-up list and its organizer assignments into the
engagement table ("the book"): each sign-up with its person's turf and
responsible organizer, latest recruiter, scheduled flag, lifetime and rolling
attendance counts, activity tier and contact link, plus the call lists,
scoreboards and data-quality reports built on it.

Every job is a lazy DataFrame plan made of built-in Spark expressions; the
package is organised as

* ``functions`` - column expressions (predicates, name split, link token ...)
* ``sources``   - readers, sheet import, versioned table snapshots, exports
* ``operators`` - reusable table operators (filters, per-person features,
                  skew-safe joins, tiers, ranking)
* ``plans``     - end-to-end jobs and reports
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
