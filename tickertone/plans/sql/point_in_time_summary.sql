-- uses: daily_snapshots as snapshots, snapshot_summaries
SELECT * FROM snapshot_summaries
