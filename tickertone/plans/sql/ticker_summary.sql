-- uses: present_snapshot as snapshots, snapshot_summaries
SELECT * EXCLUDE (as_of) FROM snapshot_summaries
