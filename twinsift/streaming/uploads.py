"""Deduplicate each uploaded CSV file as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.functions.similarity import DEFAULT_THRESHOLD
from twinsift.jobs.uploads import build_request_outputs
from twinsift.operators.requests import (
    label_requests,
    create_request_per_file,
    summarize_requests,
)
from twinsift.sources.uploads import read_uploads, unreadable_files
from twinsift.storage import materialize
from twinsift.streaming.base import MicroBatchJob
from twinsift.streaming.tables import AppendTable


class UploadDeduplicator(MicroBatchJob):
    """Deduplicate within each file and append to ``matching_sets``, ``duplicates``, ``clean`` and ``file_report``.

    Unreadable files are written to ``quarantine`` in full, with the failure reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        selection: str,
        threshold: int = DEFAULT_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self.selection = selection
        self.threshold = threshold

    def output(self, name: str) -> AppendTable:
        """Return the output table with the given name."""
        return AppendTable(self.spark, f"{self.folder}/{name}")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        uploads = read_uploads(batch_df)
        requests = create_request_per_file(uploads, self.selection, self.threshold)
        labelled = materialize(label_requests(requests, uploads))
        outputs = build_request_outputs(labelled)
        outputs["quarantine"] = batch_df.join(unreadable_files(uploads), "file_id")
        outputs["file_report"] = summarize_requests(requests, uploads, labelled)
        for name, df in outputs.items():
            self.output(name).write(df.drop("request_id"), batch_id)

    def result(self) -> DataFrame:
        return self.output("file_report").read()
