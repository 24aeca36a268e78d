"""The historical incident archive."""
