"""Readers and writers: daily rollup tables and tab-separated text lists."""
