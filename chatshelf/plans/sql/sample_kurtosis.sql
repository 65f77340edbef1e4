-- uses: sample_skewness_kurtosis
SELECT sample_id, kurtosis FROM sample_skewness_kurtosis
