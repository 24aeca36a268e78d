"""Test suite. All incidents, codes and messages built by the tests are synthetic."""
