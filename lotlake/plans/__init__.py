"""The warehouse's batch jobs: the clean layer, the marts, the nightly run and table maintenance."""
