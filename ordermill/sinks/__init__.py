"""Writers: dated CSV snapshots of reports."""
