"""End-to-end jobs: named (spark, folder) entry points, table-writing jobs and keyed-table upserts."""
