"""Entity resolution jobs: duplicate ids, linked accounts and near-duplicate names."""
