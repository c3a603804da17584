"""DataFrame-in, DataFrame-out operators. None reads files; the ``plans``
package wires them to the tables of a data folder."""
