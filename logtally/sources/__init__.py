"""Table loaders, text-log readers, report sinks and shared work folders."""
