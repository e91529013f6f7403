"""Readers and writers: Parquet table folders, day-folder trees and catalog tables."""
