"""Writers and the staged commit protocol that publishes their output."""
