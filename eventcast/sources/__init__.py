"""Sources and sinks: paged JSON responses, source metadata checks, snapshots,
manifests and table fingerprints."""
